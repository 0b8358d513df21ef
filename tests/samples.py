"""Builders for sample emails and web pages. All addresses, companies and certificates are synthetic."""

from glasshouse.plans.certificates.extraction import TABLE_ID
from glasshouse.sources.mail import GLN_FEED, MUTATION_FEED
from tests.support import make_attachment, make_sender

GLN_HEADER = (
    "gln_company_address_code; expiry_date ;gln_code_requester;;\r\n"
    "auction_registration_nr;chamber_registration_number;street_number;company_name;note\r\n"
)


def make_gln_mail(*lines, header=GLN_HEADER, **overrides):
    return {
        "folder": GLN_FEED.folder,
        "sender": make_sender(GLN_FEED.senders[0].upper()),
        "subject": "FW: Mutatie GLN codes",
        "attachments": [make_attachment("GLNPLE.txt", header + "\r\n".join(lines))],
        **overrides,
    }


def make_mutation_mail(*attachments, **overrides):
    return {
        "folder": MUTATION_FEED.folder,
        "sender": make_sender(MUTATION_FEED.senders[0]),
        "attachments": list(attachments),
        **overrides,
    }


def make_certificate_row(reference, operator="", expires_on="", activities=()):
    return [
        reference,
        operator,
        "Authority",
        "".join(f"<span>{name}</span>" for name in activities),
        "",
        "",
        expires_on,
    ]


def make_certificate_page(*rows, **overrides):
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"
        for cells in rows
    )
    return {
        "site": "certificates",
        "body": f"<table id={TABLE_ID}><tbody>{body}</tbody></table>",
        **overrides,
    }
