"""Item selection under budget uncertainty."""
