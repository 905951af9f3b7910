"""Models trained on warehouse data to impute missing values and make recommendations.

Every entry point takes a SparkSession and a warehouse or snapshot folder. Those that train a model save it,
with a ``metrics`` table computed on held-out recipes, to a new ``model_folder``, which defaults to scratch space.
"""
