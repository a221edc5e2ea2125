"""Daily KPIs.

There are three groups, which share column names but define them differently:

* headline metrics cover all orders and compute GMV from payments;
* KPIs keyed by ``date_key`` cover all orders and compute GMV from item prices;
* snapshots, keyed by ``date``, cover only booked or delivered orders and are rounded.

Every function takes silver tables or the fact tables derived from them.
"""
