"""Lazy query plans that build the order-line fact table and the product catalogue from the shop's source tables."""
