"""Stage 2: the warehouse table, its maintenance, and the seven dashboard analyses."""
