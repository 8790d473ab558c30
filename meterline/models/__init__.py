"""Jobs that train models on the stored history, persist them and use them for scoring."""
