"""End-to-end plans: the attribution pipeline and its published report."""
