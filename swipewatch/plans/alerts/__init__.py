"""Jobs that merge alerts, prepare them for analyst review, and evaluate alert quality."""
