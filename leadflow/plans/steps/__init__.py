"""Individual pipeline steps that can be run standalone on the input tables to inspect their output."""
