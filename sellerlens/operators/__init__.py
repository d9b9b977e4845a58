"""Table-level operators, one module per business area."""
