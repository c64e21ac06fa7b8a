"""Schema-generic DataFrame operators. None triggers an action or reads the clock."""
