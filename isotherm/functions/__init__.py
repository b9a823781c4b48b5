"""Column expressions made of built-in functions, and NumPy helpers for one site's series."""
