"""Graph and similarity analysis of songs, artists and listeners, based on play history."""
