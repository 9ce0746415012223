"""Reading raw inputs and writing typed tables and exports."""
