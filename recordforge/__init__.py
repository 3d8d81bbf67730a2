"""recordforge: set-based business-record jobs on Spark DataFrames.

Reports, bulk validation and change jobs for five record domains (shop,
workforce, hospital, library and education), written with the public
DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["session", "schemas"]
