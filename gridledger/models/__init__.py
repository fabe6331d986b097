"""Models for imputing missing utility data and detecting anomalous file deliveries."""
