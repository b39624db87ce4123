"""Basket, shopper and demand analytics computed from order lines."""
