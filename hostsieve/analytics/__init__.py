"""Reports on sources, lists, subscribers and traffic, built from the operators."""
