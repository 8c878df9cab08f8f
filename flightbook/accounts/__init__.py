"""Multi-level advertiser hierarchy analysis. The marts resolve only one parent level."""
