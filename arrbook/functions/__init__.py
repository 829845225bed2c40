"""Column expressions shared by the operators: date arithmetic, exact decimal arithmetic and business rules."""
