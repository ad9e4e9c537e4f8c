"""Inventory and sales metrics for analysts."""
