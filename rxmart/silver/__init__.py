"""The silver layer: feeds with normalized keys, deduplicated master data, and monthly sales."""
