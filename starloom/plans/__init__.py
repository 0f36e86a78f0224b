"""Pipelines for the retailer's two warehouses, from raw feeds to reports.

`shop` builds an order-line star schema from the shop's seven tables. `ventes` builds an order star schema
from the order, client and catalog files. The feeds share locations but no ids, and their rules differ.
"""
