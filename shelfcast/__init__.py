"""shelfcast: retail point-of-sale demand modelling on Spark.

Cleans and enriches weekly store x product sales, derives market shares and
series features, fits price and promotion response models, forecasts many
series in parallel and ranks models on a time-based holdout.
"""

__version__ = "0.1.0"
