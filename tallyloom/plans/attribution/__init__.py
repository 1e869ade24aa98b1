"""Marketing attribution: allocating conversion credit across the contributing channels."""
