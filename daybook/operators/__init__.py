"""DataFrame-to-DataFrame operators over landed records, stored messages, links and replies."""
