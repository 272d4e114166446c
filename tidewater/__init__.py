"""tidewater: a supply-chain analytics warehouse built on Spark DataFrames.

Raw order-line and product page-view extracts land in a *bronze* layer as text,
are typed and conformed into a *silver* star schema (customer, product,
department and calendar dimensions; sales and page-view facts), checked by
data-quality rules, and published as *gold* views and dashboard reports.
"""

__version__ = "0.1.0"
