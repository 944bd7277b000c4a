"""Analysis of whether previously hacked projects are more likely to be hacked again."""
