"""Client identity, purchase behaviour and prediction queries."""
