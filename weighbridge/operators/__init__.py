"""Schema-agnostic distributed DataFrame operators."""
