"""Models trained on the sales data. Predictive models can be saved and loaded."""
