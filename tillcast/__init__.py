"""tillcast: retail demand analytics on Spark.

Cleans till (point-of-sale), stocking, supply-chain and dimension tables,
adds calendar features, joins facts to stores, places and products, reports
on sales and supply, and trains MLlib demand models. Every step is a
DataFrame transformation, so the same code runs on one machine or a cluster.
"""

__version__ = "0.1.0"
