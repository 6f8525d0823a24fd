"""Composable DataFrame operators. Each takes and returns DataFrames and runs no Spark action unless its
docstring says so."""
