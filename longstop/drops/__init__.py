"""Match files that arrive after the initial archive load: new matches, corrections and withdrawals."""
