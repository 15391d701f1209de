"""Column-expression helpers: every function returns a Spark Column built from built-ins,
except the two small Arrow-batched helpers in ``text`` (Unicode NFC and HTML entities)."""
