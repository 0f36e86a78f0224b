"""The order warehouse: order, client and catalog files, a star schema at order grain, and its reports.

Tables and columns keep the French names used in the source files.
"""
