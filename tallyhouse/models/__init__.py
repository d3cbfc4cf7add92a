"""Statistical and predictive models of delivery, satisfaction, demand and customers."""
