"""Query plan helpers shared by the operators: lookups, global ordering, tiling and checkpoints."""
