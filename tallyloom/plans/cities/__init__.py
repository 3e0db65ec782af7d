"""Compare cities by annual GDP and retail sales."""
