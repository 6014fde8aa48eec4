"""Writers. Nothing is overwritten: a replayed micro-batch adds a second attempt, which readers ignore."""
