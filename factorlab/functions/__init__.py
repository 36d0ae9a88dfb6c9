"""Column builders: rolling factor maths, text decoding and time parsing."""
