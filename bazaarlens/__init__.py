"""bazaarlens: marketplace order analytics on Spark.

Lazy DataFrame-in, DataFrame-out operators over the seven raw marketplace
tables (buyers, geo_points, purchases, purchase_lines, catalog, merchants,
category_names): RFM customer segmentation, order seasonality, category and
seller rankings, regional summaries for maps, data-quality checks and
streaming versions of the headline counts.
"""

__version__ = "0.1.0"
