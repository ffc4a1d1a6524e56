"""Column expressions and scalable aggregates shared by the operators."""
