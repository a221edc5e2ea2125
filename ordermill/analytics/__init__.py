"""Reports beyond the daily KPIs: sales, sellers, customers, logistics and baskets.

Unlike the daily KPIs, these reports deduplicate orders that are repeated in the export.
"""
