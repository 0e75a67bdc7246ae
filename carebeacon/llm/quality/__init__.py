"""An interpretable text quality classifier based on additive lookup tables."""
