"""Column expressions shared by the operators: text cleaning, safe statistics, risk labels."""
