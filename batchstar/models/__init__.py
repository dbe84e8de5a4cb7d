"""Models trained on the star schema: cost, readmission risk, demand and patient segments."""
