"""DataFrame -> DataFrame building blocks.

manifest   current versions, typing and derived measures of manifest lines
tariff     page and statistics extraction, tariff refresh and current view
audit      valuation audit against the tariff
documents  house-bill documents, totals, freight and reconciliations
analytics  cross-shipment risk and activity profiles
ranking    positions and runs within groups of any size
joins      size-checked broadcast
"""
