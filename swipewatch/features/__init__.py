"""Payment feature definitions shared by training and scoring."""
