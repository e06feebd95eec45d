"""Generic DataFrame operators, written so that a hot key never lands whole in one task."""
