"""panelcast: weekly demand forecasting over many store-department series on Spark.

The package joins raw sales, covariate and store tables into a weekly feature
panel, trains and compares MLlib regressors, decomposes sales into trend,
season and residual, and keeps current tables up to date from streams of
landed export files.  Every step is a DataFrame transformation; nothing is
collected to the driver except scalars, leaderboards and model parameters.
"""

__version__ = "0.1.0"
