"""Entity resolution for patient ids, hospital names and disease names."""
