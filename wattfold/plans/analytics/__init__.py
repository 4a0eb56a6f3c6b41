"""Load and price analysis of the portfolio."""
