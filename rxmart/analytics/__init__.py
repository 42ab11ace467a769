"""Analytics on cleaned sales beyond the gold layer.

Every ``sales`` argument accepts either the wide or the monthly layout.
"""
