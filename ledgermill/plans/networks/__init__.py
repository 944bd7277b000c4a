"""Usage tables with a common schema across networks."""
