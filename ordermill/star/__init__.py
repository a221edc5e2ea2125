"""The star schema: order and item facts, and the dimensions that describe them."""
