"""Small ad hoc queries that each use one building block and serve as templates for new analyses."""
