"""Plans: whole jobs composed from the operators, and the storage they publish to."""
