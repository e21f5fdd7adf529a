"""Team and player ratings adjusted for opponent strength."""
