"""Parsers for the three formats that Spark cannot read natively. Each converts one file into plain rows.

They run on executors and use only the standard library. Headers, casting and validation are handled in Spark.
"""
