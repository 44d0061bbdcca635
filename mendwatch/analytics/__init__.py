"""Work order analytics: repair outcomes, labour effort, equipment condition and reliability."""
