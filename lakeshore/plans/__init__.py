"""End-to-end jobs and reports. Each public function takes a session and the
folder holding the input tables and returns a lazy DataFrame."""
