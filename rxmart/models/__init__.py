"""Models trained on cleaned sales data.

Spark aggregates the sales, the model is fitted on those aggregates, and Spark scores every row.
Models that grow with the master data are kept as tables and applied with a join. Forecasts train on
months 1 to 9 only, holding out the last quarter for evaluation.
"""
