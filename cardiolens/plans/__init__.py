"""Multi-step workflows: the whole heart-risk study and its variant comparisons."""
