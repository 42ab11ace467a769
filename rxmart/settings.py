"""Business defaults. Each can be overridden by an argument in every job that uses it."""

# Normalized name of the default manufacturer for reports.
OWN_MANUFACTURER = "QUILLMERE_LABS"

# Calendar year covered by the sales feed.
SALES_YEAR = 2023
