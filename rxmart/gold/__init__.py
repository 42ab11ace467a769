"""The gold layer: five aggregate tables that answer the recurring business questions."""
