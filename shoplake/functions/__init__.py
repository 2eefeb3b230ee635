"""Column expressions: order-event codec, deterministic generators, text folding."""
