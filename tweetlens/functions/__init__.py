"""Column expressions: the building blocks every operator and job shares."""
