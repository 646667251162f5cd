"""The same jobs kept current while their inputs arrive as streams."""
