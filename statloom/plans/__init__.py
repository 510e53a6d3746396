"""Ten end-to-end analyses, one package each.

``job`` defines the analysis and its reports. ``queries`` exposes individual results as functions
that take a SparkSession and an input folder. A ``.sql`` file named after a query contains its plain
SQL equivalent.
"""
